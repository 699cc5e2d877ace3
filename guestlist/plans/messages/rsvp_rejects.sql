-- uses: validated_messages
SELECT seq, reject_reason, payload FROM validated_messages WHERE reject_reason IS NOT NULL
