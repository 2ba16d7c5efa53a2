-- The messages that give no fact, with the reason.
-- uses: retail/winning_messages
SELECT message.row_id, txn_id, message.ts, message.status, coalesce(fault, 'duplicate') AS reason,
    if(fault IS NULL, winner.row_id, NULL) AS kept_row_id
FROM judged_messages AS message LEFT JOIN winning_messages AS winner USING (txn_id)
WHERE message.row_id IS DISTINCT FROM winner.row_id
