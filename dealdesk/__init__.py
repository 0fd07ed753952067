"""Sales-pricing analytics on Spark: clean order lines, model deal outcomes, recommend discounts."""
