SELECT crawl_id, page_no, tree.id, tree.parent, tree.key, tree.type, tree.value, tree.fullkey,
       tree.path, replace(tree.fullkey[3:], '"', '') AS member_path
FROM page_documents, json_tree(document::JSON) tree
