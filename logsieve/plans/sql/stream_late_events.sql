-- uses: topic_members
SELECT shard_id, offset_no, event_time, cutoff,
    CASE WHEN ahead THEN 'ahead' WHEN count(*) = 2 THEN 'late' ELSE 'half_late' END AS reason
FROM topic_members
WHERE ahead OR window_start + INTERVAL 10 SECOND <= cutoff
GROUP BY shard_id, offset_no, event_time, cutoff, ahead
