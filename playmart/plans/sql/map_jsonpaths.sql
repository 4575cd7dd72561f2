SELECT
    doc ->> 'userId' AS listener, doc ->> 'ts' AS epoch_ms, doc ->> 'appBuild' AS app_build,
    doc ->> 'useragent' AS agent, doc ->> 'page' AS page, doc ->> 'referrer' AS referrer
FROM ${log_line_values}
WHERE doc IS NOT NULL
