"""Fuzzy matching and entity resolution for name variants, colleagues, referrals and persons."""
