select *, if(json_type(try_cast(decode(msg_value) as json)) = 'OBJECT', decode(msg_value), null) as body
from status_messages
