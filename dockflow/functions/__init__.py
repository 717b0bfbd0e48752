"""Column-level helpers: JSON decoding, strict casts, time keys, calendars."""
