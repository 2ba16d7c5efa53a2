-- One enriched fact per transaction.
-- uses: retail/winning_messages
SELECT * EXCLUDE (row_id, received_at) FROM winning_messages
