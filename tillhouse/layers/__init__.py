"""The four warehouse layers: bronze (raw), silver (cleaned), gold (star schema) and marts."""
