"""Column expressions: user-agent labels, URL domains, time parts, keys and ordering."""
