-- uses: complete_deals
SELECT * FROM complete_deals WHERE qtr_id IS NOT NULL AND msrp > 0 AND priceeach > 0
