"""Column expressions shared by the operators: text keys and labels, search
and highlight predicates, interval math and the Jaro distance."""
