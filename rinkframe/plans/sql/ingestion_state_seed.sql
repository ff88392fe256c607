SELECT pipeline_name, last_success_date, updated_at FROM ingestion_state
UNION ALL
SELECT 'schedule_ingest', DATE '2024-10-01', TIMESTAMPTZ '2025-04-21 06:00:00+00'
WHERE NOT EXISTS (SELECT 1 FROM ingestion_state WHERE pipeline_name = 'schedule_ingest')
