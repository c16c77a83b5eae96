SELECT field,
       CASE WHEN regexp_full_match(normal, 'ticker|date|ingested_at|snapshot|row_pos|request_id'
                     || '|bar_interval|daily_return|ma_\d+|previous_close|previous_snapshot'
                     || '|first_copy|status|year_month|part_(of_\d+|year|month|day)|_.*')
            THEN 'provider_' || normal ELSE normal END AS name,
       count(*) AS uses
FROM (
    SELECT label.field AS field, replace(lower(label.field), ' ', '_') AS normal
    FROM (
        SELECT unnest(header) AS label
        FROM (SELECT DISTINCT ON (request_id, ticker) header FROM provider_responses)
    )
)
GROUP BY ALL
