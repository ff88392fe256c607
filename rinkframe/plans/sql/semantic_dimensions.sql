SELECT owner_strength_state, zone_code, score_state,
       CASE zone_code WHEN 'O' THEN 'Offensive' WHEN 'D' THEN 'Defensive' WHEN 'N' THEN 'Neutral'
                      ELSE 'Unknown' END AS zone_label,
       CASE substr(CASE WHEN starts_with(owner_strength_state, 'EN_') THEN substr(owner_strength_state, 4)
                        ELSE owner_strength_state END, 1, 2)
            WHEN 'EV' THEN 'Even Strength' WHEN 'PP' THEN 'Power Play' WHEN 'SH' THEN 'Short Handed'
            ELSE 'Other' END AS state_label,
       coalesce(starts_with(owner_strength_state, 'EN_'), false) AS empty_net_flag
FROM (SELECT DISTINCT owner_strength_state, zone_code, score_state FROM shots)
