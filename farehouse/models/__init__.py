"""The staging and core layers: dimension histories, reduced trip events and the trip fact table."""
