SELECT place::BIGINT AS sort_position, runtime_bin, low, high
FROM (VALUES (1, '0-60', 0, 60), (2, '61-90', 61, 90), (3, '91-120', 91, 120),
             (4, '121-150', 121, 150), (5, '151-180', 151, 180), (6, '181-240', 181, 240),
             (7, '241+', 241, 9007199254740992)) AS bands(place, runtime_bin, low, high)
