-- uses: parsed_messages
SELECT msg_offset, text FROM parsed_messages
