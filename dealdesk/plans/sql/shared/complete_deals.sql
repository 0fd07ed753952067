-- uses: trimmed_deals
SELECT * FROM trimmed_deals
WHERE productline <> '' AND quantityordered IS NOT NULL AND month_id IS NOT NULL AND year_id IS NOT NULL
  AND isfinite(priceeach) AND isfinite(msrp) AND msrp <> 0
