SELECT pipeline_name,
       CASE WHEN pipeline_name = 'pbp_ingest' THEN DATE '2025-04-21' ELSE last_success_date END AS last_success_date,
       CASE WHEN pipeline_name = 'pbp_ingest' THEN TIMESTAMPTZ '2025-04-21 06:00:00+00' ELSE updated_at END AS updated_at
FROM ingestion_state
