"""Functions that build column expressions from columns or column names without reading any data."""
