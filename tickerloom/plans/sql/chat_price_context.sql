-- Each ticker's newest bars as a text table.
-- uses: recent_bars, data_coverage
SELECT ticker, count(position)::INT AS bar_count,
    ifnull(
        'transaction_date open_price high_price low_price close_price volume' || chr(10) || string_agg(
            transaction_date || ' ' || array_to_string(
                [ifnull(printf('%.2f', price), 'NaN') FOR price IN [open_price, high_price, low_price, close_price]], ' '
            ) || ' ' || volume,
            chr(10) ORDER BY position
        ),
        'Không tìm thấy dữ liệu giá.'
    ) AS context
FROM data_coverage LEFT JOIN recent_bars USING (ticker)
GROUP BY ticker
