-- uses: trimmed_deals
SELECT deal_id,
       if(isfinite(msrp) AND isfinite(priceeach) AND msrp <> 0, round_even(discount_percentage * 100, 0) / 100, 0)
           AS discount_percentage,
       is_closed
FROM trimmed_deals
