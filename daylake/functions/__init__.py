"""Column expressions shared by the operators: time parsing, JSON body checks, text keys and schemas."""
