-- The price index levels of the years that are kept.
-- uses: macro_levels
SELECT * FROM macro_levels WHERE obs_date BETWEEN DATE '2023-01-01' AND DATE '2028-12-31'
