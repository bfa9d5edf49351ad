-- uses: priced_records
SELECT raw_price, price, number IS NOT NULL AS is_number, count(*) AS n_records FROM priced_records GROUP BY ALL
