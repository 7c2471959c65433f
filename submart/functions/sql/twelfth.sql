-- Money is multiplied by this decimal, because DuckDB would divide it in doubles.
SELECT 0.08333333333333333333
