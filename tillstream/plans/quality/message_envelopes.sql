SELECT value, timestamp FROM trans_messages
