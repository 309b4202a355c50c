"""Reports on purchases and on the sales and clients star schema."""
