"""Writers and catalog maintenance: partitioned appends, table DDL, overwrites."""
