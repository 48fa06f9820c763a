"""Column-level building blocks: JSON codec, stamping, conforming and splits."""
