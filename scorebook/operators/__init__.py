"""DataFrame -> DataFrame building blocks; none of them reads or writes storage."""
