-- uses: branch_sales
SELECT cso_id, month,
    count(*) FILTER (is_job AND sold = 'scored') AS contracts_sold,
    count(*) FILTER (is_job AND paid = 'scored') AS contracts_collected,
    count(*) FILTER (is_job AND sold = 'paint') AS paint_sold,
    count(*) FILTER (is_job AND paid = 'paint') AS paint_collected,
    count(*) FILTER (is_job AND sold = 'gift') AS donated,
    count(*) FILTER (sold = 'scored') AS contracts_sold_all,
    count(*) FILTER (paid = 'scored') AS contracts_collected_all,
    count(*) FILTER (sold = 'paint') AS paint_sold_all, count(*) FILTER (paid = 'paint') AS paint_collected_all,
    count(*) FILTER (sold = 'gift') AS donated_all,
    count(*) FILTER (is_job AND sold = 'scored' AND product = 'Floor') AS floor_sold,
    contracts_sold - floor_sold AS plaster_sold,
    sum(if(sold = 'scored', sqme, 0))::DOUBLE AS sqme_sold, sum(if(paid = 'scored', sqme, 0))::DOUBLE AS sqme_collected,
    sum(if(sold = 'scored' AND product = 'Floor', sqme, 0))::DOUBLE AS floor_sqme_sold,
    sum(if(sold = 'scored', value, 0))::DOUBLE AS value_sold, sum(if(sold = 'paint', area, 0))::DOUBLE AS paint_m2,
    sum(if(sold = 'paint', sqme, 0))::DOUBLE AS paint_sqme,
    sum(if(paid = 'paint', sqme, 0))::DOUBLE AS paint_collected_sqme,
    sum(if(sold = 'paint', value, 0))::DOUBLE AS paint_value
FROM branch_sales
GROUP BY cso_id, month
