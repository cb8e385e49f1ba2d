"""Purchase and poll models: trained with Spark, saved as tables, applied as column expressions."""
