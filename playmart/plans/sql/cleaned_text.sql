-- The text "value" as a load stores it.
CASE WHEN NOT regexp_full_match(value, '[[:space:]]*') THEN ${fitted_text} END
