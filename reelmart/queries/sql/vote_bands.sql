SELECT place::BIGINT AS sort_position, votes_bin, low, high
FROM (VALUES (1, '0-10', 0, 10), (2, '11-50', 11, 50), (3, '51-100', 51, 100),
             (4, '101-500', 101, 500), (5, '501-1k', 501, 1000), (6, '1k-5k', 1001, 5000),
             (7, '5k-10k', 5001, 10000), (8, '10k-50k', 10001, 50000),
             (9, '50k-100k', 50001, 100000), (10, '100k-500k', 100001, 500000),
             (11, '500k+', 500001, 999999999)) AS bands(place, votes_bin, low, high)
