"""Raw messages: validation, decoding and schema drift."""
