"""Jobs that fit vocabularies and train models on exams and readings."""
