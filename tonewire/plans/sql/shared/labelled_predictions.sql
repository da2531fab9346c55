SELECT * FROM ({{named_predictions}}) WHERE list_contains(class_labels, true_label)
