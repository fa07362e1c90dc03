SELECT msg_offset, value, timestamp FROM trans_messages
