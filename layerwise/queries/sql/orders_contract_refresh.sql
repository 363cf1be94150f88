WITH checked AS (
    SELECT *, concat(
        if(o_custkey IS NULL, 'missing_o_custkey;', ''),
        if(o_orderstatus IS NULL, 'missing_o_orderstatus;', ''),
        if(o_totalprice IS NULL OR isnan(o_totalprice), 'missing_o_totalprice;', ''),
        if(o_orderdate IS NULL, 'missing_o_orderdate;', ''),
        if(o_orderstatus NOT IN ('F', 'O'), 'invalid_o_orderstatus;', ''),
        if(o_totalprice NOT BETWEEN 0 AND 450000 AND NOT isnan(o_totalprice),
           'out_of_range_o_totalprice;', '')) AS reason
    FROM orders
)
SELECT o_orderkey, reason AS _rejection_reason,
       if(reason = '', row_number() OVER (PARTITION BY reason ORDER BY o_orderkey), NULL)
           AS record_id,
       CASE WHEN reason <> '' THEN NULL
            WHEN o_totalprice <= 100000 THEN 'low'
            WHEN o_totalprice <= 300000 THEN 'middle'
            ELSE 'high' END AS price_band
FROM checked
