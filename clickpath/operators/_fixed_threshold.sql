threshold AS (SELECT 4000::DOUBLE AS threshold)
