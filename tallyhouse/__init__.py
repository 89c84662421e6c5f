"""Load, aggregate, audit and analyse political fundraising disclosures with PySpark."""
