SELECT message_id, {{json_object payload}} AS body FROM payment_messages
