-- Households, by passing the least visitor id along shared members until nothing changes.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT ut_visitor_id, nullif(member_id_hash, 'NV') AS member
    FROM event_messages WHERE ut_visitor_id <> 'NV'
), labels(ut_visitor_id, group_id) USING KEY (ut_visitor_id) AS (
    SELECT DISTINCT ut_visitor_id, ut_visitor_id FROM sightings
    UNION ALL
    SELECT far.ut_visitor_id, min(labels.group_id)
    FROM labels
    JOIN sightings AS near ON near.ut_visitor_id = labels.ut_visitor_id
    JOIN sightings AS far ON far.member = near.member
    JOIN recurring.labels AS held ON held.ut_visitor_id = far.ut_visitor_id
    WHERE labels.group_id < held.group_id
    GROUP BY far.ut_visitor_id
)
SELECT DISTINCT ut_visitor_id, group_id,
       count(DISTINCT ut_visitor_id) OVER (PARTITION BY group_id) AS visitor_count,
       count(DISTINCT member) OVER (PARTITION BY group_id) AS member_count
FROM labels JOIN sightings USING (ut_visitor_id)
