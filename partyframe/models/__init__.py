"""Linear and tree models, trained with distributed aggregations and scored with column expressions."""
