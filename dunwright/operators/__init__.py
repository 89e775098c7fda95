"""Campaign pipeline steps and general-purpose DataFrame transformations."""
