-- Every stock movement once, with missing units as 0.
SELECT DISTINCT * REPLACE (
    coalesce(units_in, 0)::BIGINT AS units_in, coalesce(units_out, 0)::BIGINT AS units_out)
FROM stock_moves
