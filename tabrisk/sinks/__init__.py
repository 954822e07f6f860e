"""Writers for folders, versioned tables and JDBC warehouses."""
