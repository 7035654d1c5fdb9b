"""Column functions: message codecs, calendar parts, validation rules, canonical names."""
