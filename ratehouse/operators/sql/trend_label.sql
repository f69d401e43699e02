-- The label for rate_change.
coalesce(['Improving', 'Stable', 'Worsening'][2 + sign(rate_change)], 'No previous data')
