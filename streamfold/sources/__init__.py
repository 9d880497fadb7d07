"""Reading topics, landing records and writing keyed outputs."""
