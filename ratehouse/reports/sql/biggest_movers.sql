SELECT year, {{trend_label}} AS trend_direction,
       (row_number() OVER (
           PARTITION BY year, sign(rate_change) ORDER BY abs(rate_change) DESC, entity
       ))::INT AS place,
       entity, unemployment_rate, rate_change
FROM {{yearly_moves}}
WHERE rate_change <> 0
QUALIFY place <= 10
