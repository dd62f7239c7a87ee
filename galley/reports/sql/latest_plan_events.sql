-- uses: refresh_events
SELECT event_id, logged_at, output_dataset, status, planning_information FROM refresh_events
WHERE planning_information IS NOT NULL ORDER BY logged_at DESC, event_id DESC LIMIT 10
