-- Each delivered line once, with its text and the typed values read from it.
WITH counted AS (
    SELECT *, count(*) AS n_copies FROM quote_rows GROUP BY ALL
), pieces AS (
    SELECT *,
        ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'] AS months,
        trim(month_label, ' ') AS month_text,
        trim(prior_settle, ' ') AS price_text,
        regexp_replace(trim(collected_date, ' '), '^(\d+)/(\d+)/(\d+)$', '\3-\1-\2') AS date_text,
        regexp_extract_all(updated, '[^ ]+') AS tokens
    FROM counted
), stamped AS (
    SELECT *,
        CASE WHEN len(tokens) >= 5
              AND regexp_full_match(tokens[1], '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
              AND regexp_full_match(array_to_string(tokens[-3:], ' '), '\d\d? [A-Za-z]{3} \d{4}')
              AND tokens[-1] != '0000'
             THEN try_cast(tokens[-1] || '-' || list_position(months, lower(tokens[-2]))
                           || '-' || tokens[-3] AS DATE)
        END AS updated_date
    FROM pieces
)
SELECT feed_id, snapshot_date, version_no, row_pos, landed_at, n_copies, metric_id, month_label,
    prior_settle, last_price, price_change, volume, hi_low_limit, updated,
    collected_date AS collected_text,
    CASE WHEN regexp_full_match(month_text, '[A-Za-z]{3}[ -](\d\d|\d{4})|(\d\d|\d{4})[ -][A-Za-z]{3}')
         THEN 200000 + 100 * CAST(right(regexp_extract(month_text, '\d+'), 2) AS INT)
              + list_position(months, lower(regexp_extract(month_text, '[A-Za-z]+')))
    END AS month_rank,
    CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)')
         THEN try_cast(price_text AS DOUBLE)
    END AS price,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') AND date_text NOT LIKE '0000%'
         THEN try_cast(date_text AS DATE)
    END AS collected_date,
    updated_date,
    CASE WHEN updated_date IS NOT NULL THEN tokens[1] END AS updated_time_24,
    strftime(strptime(updated_time_24, '%H:%M:%S'), '%I:%M %p') AS updated_time,
    CASE WHEN updated_date IS NOT NULL THEN tokens[2] END AS updated_time_zone
FROM stamped
