"""The silver layer: cleansed records with full SCD Type 2 history."""
