-- The longest start of the text "value" that fits 256 bytes.
CASE
    WHEN strlen(value) > 256
        THEN left(value, len(list_filter(range(1, 257), lambda n: strlen(left(value, n)) <= 256)))
    ELSE value
END
