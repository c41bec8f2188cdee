"""The lender's business rules, implemented as DataFrame transformations."""
