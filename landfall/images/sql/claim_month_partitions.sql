-- Current claims per business month.
SELECT if(regexp_full_match(cells[5], '\d{4}-\d\d-\d\d') AND try_cast(cells[5] AS DATE) NOTNULL,
          cells[5][:7], 'unknown') AS service_month,
       count(*) AS claim_count, coalesce(sum(amounts[7]), 0)::DECIMAL(22, 2) AS total_amount
FROM last_log_rows
WHERE target_table = 'claim_image' AND is_live
GROUP BY ALL
