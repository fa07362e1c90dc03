-- uses: parsed_messages
SELECT msg_offset, timestamp, reason, hex(value) AS value_hex FROM parsed_messages WHERE reason IS NOT NULL
