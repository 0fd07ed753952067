-- uses: priced_deals
SELECT * FROM priced_deals WHERE quantityordered >= 0
