-- The band of unemployment_rate: one step up for each limit that it reaches.
['Very Low', 'Low', 'Moderate', 'High', 'Very High'][
    1 + len([bound FOR bound IN [4, 8, 12, 20] IF unemployment_rate >= bound])
]
