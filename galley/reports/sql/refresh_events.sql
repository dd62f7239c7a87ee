WITH objects AS (SELECT *, CASE WHEN try(json_type(details)) = 'OBJECT' THEN details::JSON END AS doc FROM refresh_log)
SELECT event_id, run_id, timezone('UTC', logged_at) AS logged_at,
       doc ->> '$.flow_definition.output_dataset' AS output_dataset, doc ->> '$.flow_progress.status' AS status,
       CASE WHEN json_type(doc, '$.flow_progress.output_rows') LIKE '%INT'
           THEN (doc ->> '$.flow_progress.output_rows')::BIGINT END AS output_rows,
       nullif((doc -> 'planning_information')::VARCHAR, 'null') AS planning_information
FROM objects
