SELECT click_id,
       (3 * max(is_attributed) FILTER (path = 'output/trees_a.csv')
        + 4 * max(is_attributed) FILTER (path = 'output/trees_b.csv')
        + 5 * max(is_attributed) FILTER (path = 'output/online.csv')
        + 6 * max(is_attributed) FILTER (path = 'output/stacked.csv')) / 18 AS is_attributed
FROM test_log LEFT JOIN submissions USING (click_id)
GROUP BY click_id
