"""Writers: daily document stores, catalogs, the message topic and keyed tables."""
