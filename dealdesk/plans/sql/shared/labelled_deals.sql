-- uses: scorable_deals
SELECT * FROM scorable_deals WHERE status_class IS NOT NULL
