"""DataFrame -> DataFrame operators over the inventory datasets."""
