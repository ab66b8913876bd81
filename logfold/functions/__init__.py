"""Column expressions shared by the operators: text decoding and splitting,
wire codecs for keys and values, and validation of typed fields."""
