-- Member updates with that member's events of the half hour before.
SELECT DISTINCT c.hub_partition AS cdc_partition, c.sequence_number AS cdc_sequence,
       w.hub_partition AS web_partition, w.sequence_number AS web_sequence, row_key AS member_id,
       committed AS commit_time, w.enqueued AS event_time, page_name
FROM configured_changes AS c JOIN event_messages AS w ON member_id_hash = data_cells[3]
WHERE source_table = 'core.member' AND operation = 'UPDATE' AND member_id_hash <> 'NV'
  AND w.enqueued BETWEEN committed - INTERVAL 30 MINUTE AND committed
