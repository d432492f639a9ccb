"""Credit domain logic: tables, feature definitions, the scoring model and cohort reports."""
